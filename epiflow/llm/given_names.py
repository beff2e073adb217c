"""Given names by gender, without those that are also common words or places."""

from __future__ import annotations

GIVEN_NAMES = {
    "female": """
        Abigail Adriana Agnes Agnieszka Aisha Alexandra Alice Alicia Alina Alison Amanda Amelia Amy Ana Andrea Angela Angelika
        Anita Anja Ann Anna Anne Annette Annie Antonia Ashley Astrid Audrey Ayşe Barbara Beatrice Beatriz Bernadette Bettina
        Birgit Bridget Brigitte Camille Camila Carla Carmen Carol Caroline Catherine Cécile Céline Chantal Chiara Chloe Chloé
        Christina Christine Cindy Claire Clara Claudia Cristina Cynthia Deborah Denise Diana Diane Donna Doris Dorothy Edith
        Elaine Eleanor Elena Elisabeth Élise Elizabeth Ella Ellen Elsa Emily Emma Erika Esther Eva Evelyn Fatima Fatma
        Fernanda Fiona Florence Frances Francesca Françoise Gabriela Gabriele Giulia Gloria Greta Hannah Heather Heidi Heike
        Helen Helena Helga Inés Ines Ingrid Irene Isabel Isabella Isabelle Jacqueline Jane Janet Janice Jennifer Jessica Joan
        Joanna Johanna Joyce Juana Judith Judy Julia Juliana Julie Karen Karin Katarzyna Katharina Katherine Kathleen Kathryn
        Katja Kelly Kimberly Kristin Laura Lauren Lena Leonie Leticia Linda Lisa Lola Louise Lucia Lucía Lucie Lucy Luisa
        Małgorzata Manon Margaret Margarita María Maria Mariana Marie Marina Marta Martha Martina Mary Megan Melanie Melissa
        Mercedes Mia Michelle Mónica Monica Monika Nadia Nancy Natalia Natalie Nathalie Nicole Nina Olga Olivia Pamela
        Patricia Paula Pauline Petra Pilar Priya Rachel Raquel Rebecca Renate Rita Rosa Ruth Sabine Samantha Sandra Sara Sarah
        Sharon Shirley Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie Stephanie Susan Susanne Sylvie Tanja Teresa
        Theresa Tiffany Ursula Valentina Valérie Vanessa Vera Verónica Victoria Wendy Yolanda Yvonne Zoe
        Александра Алина Анастасия Анна Валентина Вера Виктория Галина Дарья Евгения Екатерина Елена Елизавета Ирина Ксения
        Лариса Людмила Марина Мария Надежда Наталья Нина Оксана Ольга Полина Светлана София Татьяна Юлия""".split(),
    "male": """
        Aaron Adam Adrian Ahmed Alan Alain Albert Alberto Alejandro Alex Alexander Alexandre Alfred Ali Álvaro Andreas Andrew
        André Andrés Andrzej Ángel Anthony Antoine Antonio António Arnold Arthur Arturo Benjamin Bernard Bernd Bob Brandon Brian
        Bruce Bruno Carl Carlo Carlos Charles Christian Christoph Christopher Claude Craig Dale Daniel David Dennis Diego Dieter
        Dirk Dominik Donald Douglas Eduardo Edward Emil Emmanuel Enrique Eric Erik Ernst Ethan Étienne Eugene Fabian Felipe Felix
        Fernando Francesco Francisco François Frank Franz Fred Frederick Friedrich Gabriel Gary Geoffrey George Georg Gerald
        Gerard Gerhard Giovanni Giuseppe Gonzalo Graham Gregory Guillaume Günter Gustav Hans Harald Harold Harry Hassan Heinrich
        Heinz Helmut Henri Henry Herbert Hermann Hugo Ian Ibrahim Ignacio Isaac Ivan Jack Jacob Jacques Jaime Jakob James Jan
        Jason Javier Jean Jeffrey Jeremy Jerry Jesús Jim Joachim Joe Joel Johann Johannes John Jonas Jonathan Jorge José Joseph
        Joshua Juan Julian Julien Jürgen Justin Karl Keith Kenneth Kevin Klaus Krzysztof Kurt Larry Laurent Lawrence Leon Leonard
        Louis Luca Lucas Luis Lukas Manuel Marc Marco Marcus Mario Markus Martin Matteo Matthew Matthias Maurice Max Mehmet Michael
        Michel Miguel Mike Mohamed Mohammed Muhammad Nathan Nicholas Nicolas Niklas Noah Olaf Oliver Olivier Oscar Otto Pablo
        Pascal Patrick Paul Paulo Pedro Peter Philip Philippe Pierre Piotr Rafael Rainer Ralph Raúl Raymond René Ricardo Richard
        Robert Roberto Roger Roland Ronald Roy Ryan Samuel Scott Sean Sebastian Sergio Simon Stefan Stephen Steve Steven Stuart
        Sven Theodor Thierry Thomas Timothy Tobias Tom Tomás Tomasz Tony Ulrich Uwe Vicente Victor Vincent Walter Werner Wilhelm
        William Wolfgang Xavier Yusuf Yves Zachary
        Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Георгий Григорий
        Даниил Денис Дмитрий Евгений Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр
        Роман Сергей Станислав Степан Фёдор Юрий Ярослав""".split(),
}
